import sys

from adsift.cli import main

sys.exit(main())
