"""Run a training-data query from the command line: ``python -m uptally.llm --help``."""

from uptally.__main__ import main
from uptally.llm import queries
from uptally.plans.catalog import public_functions

QUERIES = {
    name: query
    for name, query in public_functions(queries).items()
    if query is not queries.toxicity_model
}

if __name__ == "__main__":
    main(queries=QUERIES)
