"""Ad hoc reads and manual edits of the stored tables."""
