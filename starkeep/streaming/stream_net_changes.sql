SELECT * EXCLUDE (tracked) FROM $folded_changes
