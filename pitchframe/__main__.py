"""CLI entry point for ``python -m pitchframe``."""

from pitchframe.cli import main

if __name__ == "__main__":
    main()
