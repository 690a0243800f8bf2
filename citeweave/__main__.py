"""``python -m citeweave <job> ...`` runs one of the command-line jobs."""

from citeweave.plans.jobs import main

if __name__ == "__main__":
    main()
