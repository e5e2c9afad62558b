import sys

from downrange.cli import main

sys.exit(main())
