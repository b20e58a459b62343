"""Photo jobs: pixel points, patch grids, random patches and label overlays."""

from __future__ import annotations

import numpy as np

from sparkmine.operators.images import patch_origins, patch_stride


def test_patch_helpers():
    assert patch_origins(10, 20, 5) == []
    assert patch_origins(45, 20, 10) == [0, 10, 20, 25]
    assert patch_stride(25, 100, 20) == 5 and patch_stride(21, 21, 20) == 1 and patch_stride(200, 200, 20) == 10
