"""Sales fact pipeline: order selection, surrogate key lookup, loading and reconciliation."""
