"""Reusable DataFrame transformations.

They expect the column names defined in ``panelcast.columns`` and missing numeric values as null, as
returned by the readers in ``panelcast.sources``. ``by`` always names extra grouping columns.
"""
