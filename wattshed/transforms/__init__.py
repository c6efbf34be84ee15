"""Pure DataFrame transformations that map feed records to the warehouse schema.

Columns that a transform doesn't reference pass through, and the target table's schema determines which are stored.
At this stage, foreign keys still hold source ids and statuses are still strings.
"""
