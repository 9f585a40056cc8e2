"""Entry point for ``python -m swipelake`` and for spark-submit."""

from swipelake.cli import main

if __name__ == "__main__":
    main()
