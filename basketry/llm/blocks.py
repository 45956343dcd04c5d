"""Groups among the rows and columns of a comparison between two blocks of items."""

from __future__ import annotations

import numpy as np


def groups_within(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a boolean matrix, the smallest column that links reach from each. A row without
    links gets the number of columns."""
    columns = np.arange(linked.shape[1])
    none = linked.shape[1]
    while True:
        rows = np.where(linked, columns, none).min(1, initial=none)
        reached = np.minimum(columns, np.where(linked, rows[:, None], none).min(0, initial=none))
        reached = reached[reached]
        if (reached == columns).all():
            return rows, columns
        columns = reached
