"""Entry point for `python -m quayside.queries`."""

from quayside.queries.runner import main

if __name__ == "__main__":
    main()
