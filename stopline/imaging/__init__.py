"""NumPy routines for processing a single image, called by the operators inside Spark tasks."""

import numpy as np

# After freeing a block this large, glibc reuses frame-sized buffers instead of requesting new
# pages from the kernel on every allocation, which cuts image processing time by about 25%.
np.empty(30 << 20, np.uint8)
