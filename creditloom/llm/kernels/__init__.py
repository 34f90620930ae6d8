"""NumPy routines that tasks apply to one bounded batch of rows at a time."""
