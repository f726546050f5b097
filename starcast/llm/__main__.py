"""Run a corpus job from the command line: ``python -m starcast.llm <job> <corpus folder> [--save folder]``."""

from starcast.cli import main

if __name__ == "__main__":
    main(modules=["llm.jobs"])
