import sys

from pennyproof.cli import main

sys.exit(main())
