"""Generic DataFrame operators, independent of any particular feed or table.

Each assumes that keys may be heavily skewed and documents how it handles the skew.
"""
