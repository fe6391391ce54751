"""Entry point for `python -m stowage`."""

from stowage.cli import main

if __name__ == "__main__":
    main()
