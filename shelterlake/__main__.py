import sys

from shelterlake.cli import main

sys.exit(main())
