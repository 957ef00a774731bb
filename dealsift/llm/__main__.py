"""Runs one ready-made corpus query on a folder of tables and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from dealsift.llm import queries
from dealsift.session import build_session

QUERIES = (
    queries.template_main_text,
    queries.rule_ensemble_quality,
    queries.kneser_ney_toxicity,
    queries.lattice_likelihoods,
    queries.order_minhash_groups,
    queries.multi_index_groups,
    queries.suffix_array_overlaps,
    queries.soft_mixture_rates,
    queries.packed_sequences,
    queries.jump_hash_shards,
    queries.chat_examples,
    queries.shared_prefixes,
    queries.quotient_filter_phrases,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m dealsift.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
