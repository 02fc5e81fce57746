import sys

from ludolake.cli import main

sys.exit(main())
