import sys

from carekin.cli import main

sys.exit(main())
