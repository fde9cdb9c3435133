"""Run a job: `python -m peerprice --help`."""

from peerprice.cli import main

if __name__ == "__main__":
    main()
