"""SQL expressions for 2D distances between points and bounding boxes.

Rounding never reverses the order of two such distances, so a bound that holds for a box also
holds for the computed distance to every point in it.
"""

# Aggregate expression for the bounding box of the ``_x``, ``_y`` coordinates.
BOUNDING_BOX = "struct(min(_x) AS x0, max(_x) AS x1, min(_y) AS y0, max(_y) AS y1)"


def euclidean_norm(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean norm of a 2D vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def min_distance_to_box(box: str) -> str:
    """Return SQL for the distance from ``_x``, ``_y`` to the nearest point of a box."""
    return euclidean_norm(
        *(f"greatest({box}.{a}0 - _{a}, _{a} - {box}.{a}1, 0)" for a in "xy")
    )


def max_distance_to_box(box: str) -> str:
    """Return SQL for the distance from ``_x``, ``_y`` to the farthest point of a box."""
    return euclidean_norm(
        *(f"greatest({box}.{a}1 - _{a}, _{a} - {box}.{a}0)" for a in "xy")
    )


def min_distance_between_boxes(left: str, right: str) -> str:
    """Return SQL for the minimum distance between two boxes."""
    gaps = (
        f"greatest({left}.{a}0 - {right}.{a}1, {right}.{a}0 - {left}.{a}1, 0)"
        for a in "xy"
    )
    return euclidean_norm(*gaps)
