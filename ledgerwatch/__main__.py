import sys

from ledgerwatch.cli import main

sys.exit(main())
