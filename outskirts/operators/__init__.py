"""DataFrame transformations for cleaning, scaling, clustering and scoring points.

Most take ``keys``, the columns identifying a point's cluster, and process all clusters in one plan.
Keys must be non-null and coordinates must be finite; ``cleaning.filter_valid_points`` ensures both.
Functions named ``with_*`` or ``flag_*`` preserve all rows and columns and append new columns.
Input column names must not collide with the added columns or start with an underscore.
"""
