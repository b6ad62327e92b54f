"""Operations for preparing language-model training text, each a DataFrame job.

The code of this package travels with every Python task, so executors need no
installed copy of it.
"""

import sys

from shelfwatch.session import ship_by_value

ship_by_value(sys.modules[__name__])
