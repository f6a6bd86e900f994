import sys

from parcelmill.cli import main

sys.exit(main())
