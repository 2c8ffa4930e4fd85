import sys

from leanrows.cli import main

sys.exit(main())
