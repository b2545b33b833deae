import sys

from stampwatch.cli import main

sys.exit(main())
