import sys

from lotledger.cli import main

sys.exit(main())
