"""Run any corpus job from the command line: ``python -m scorelab.llm <job> --data-dir ...``."""

from __future__ import annotations

from collections.abc import Sequence

from scorelab import cli
from scorelab.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job named in ``argv``."""
    cli.main(
        argv,
        cli.build_parser(
            [jobs], "scorelab.llm", "Turn a raw text corpus into training data."
        ),
    )


if __name__ == "__main__":
    main()
