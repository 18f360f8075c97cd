"""``python -m salesmart``: see ``salesmart.cli``."""

import sys

from salesmart.cli import main

sys.exit(main())
