import sys

from ledgermill.cli import main

sys.exit(main())
