"""Entry point for ``python -m waferlytics``."""

from waferlytics.cli import main

if __name__ == "__main__":
    main()
