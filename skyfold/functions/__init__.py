"""Column functions: casts, text, time, maps, JSON, addresses and statistics.

Each returns a Column built from Spark's built-in expressions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from skyfold.functions.casts import *
from skyfold.functions.text import *
from skyfold.functions.time import *
from skyfold.functions.net import *
from skyfold.functions.stats import *
