"""Entry point: run ``python -m docketmill COMMAND ...`` or pass this file to ``spark-submit``."""

from docketmill.cli import main

if __name__ == "__main__":
    main()
