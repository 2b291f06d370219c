"""Reports on the typed trip archive. Dates are UTC, ids are compared as exact strings and duplicates are counted."""
