"""``python -m tripline.llm``; also the file to hand to ``spark-submit``."""

from tripline.cli import main
from tripline.llm.commands import COMMANDS

if __name__ == "__main__":
    raise SystemExit(main(jobs=COMMANDS))
