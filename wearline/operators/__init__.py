"""Table operators: functions that take DataFrames and return a DataFrame.

Tables are unordered and have no row index. Operators take grouping ``keys`` and a sort ``order``
whose last column should break all ties. NaN is treated as missing, like null.

Operators that guard against hot keys read their input more than once, so it must be deterministic.
Pass an input that is expensive to compute through ``wearline.session.materialize`` first.
"""
