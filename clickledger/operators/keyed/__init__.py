"""Keyed stores rebuilt from their command logs, and bulk reads over the result.

Each store keeps one element per row (a cell, a set member, a score, an attribute, a value,
a list element), so one large key never has to fit in one row or one task's memory.
"""
