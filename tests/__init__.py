"""Library tests. Brute-force checks use a single BLAS thread to avoid competing with Spark for cores."""

import os

os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
