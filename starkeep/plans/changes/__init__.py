"""Change log maintenance: pending changes, impact analysis and retention."""
