import sys

from tapedeck.cli import main

sys.exit(main())
