"""DataFrame operators.

A *points* DataFrame has a ``features array<double>`` column of finite values; other columns pass through.
Operators that select individual points also require a unique ``point_id``.
"""
