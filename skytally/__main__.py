import sys

from skytally.cli.main import main

sys.exit(main())
