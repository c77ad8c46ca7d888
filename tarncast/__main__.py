"""Entry point for `python -m tarncast` and `spark-submit tarncast/__main__.py`."""

from tarncast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
