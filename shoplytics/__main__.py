import sys

from shoplytics.cli import main

sys.exit(main())
