"""Entry point for ``python -m verdictflow`` and ``spark-submit``."""

from verdictflow.cli import main

if __name__ == "__main__":
    main()
