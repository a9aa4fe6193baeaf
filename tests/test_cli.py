import pytest

from reeltally.cli import main
from reeltally.operators.tagging import with_labels
from reeltally.schemas import CHANNELS, REEL_STATS, REELS, VOCABULARY
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.vocabulary import read_vocabulary_files, get_complete_rules
from tests.support import collect_sorted


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--tables", "anywhere"])
    assert "top_gainers" in capsys.readouterr().err


def test_maintain_fails_for_nonexistent_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no store"):
        main(["maintain", str(tmp_path / "typo"), "sweep"])


def test_draft_vocabulary_preserves_existing_rules_and_labels_more_reels(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.01")
    main(["draft-vocabulary", str(tmp_path), "--tables", data_dir])
    reels_df, current_rules_df = read_tables(spark, data_dir, REELS, VOCABULARY)
    draft_rules_df = get_complete_rules(
        read_vocabulary_files(spark, str(tmp_path / "draft.csv"))
    ).drop("path")
    assert collect_sorted(draft_rules_df)[: current_rules_df.count()] == collect_sorted(
        current_rules_df
    )
    unlabelled_before, unlabelled_after = (
        with_labels(reels_df, rules_df).filter("cartoon = 'none'").count()
        for rules_df in (current_rules_df, draft_rules_df)
    )
    assert unlabelled_after < 0.75 * unlabelled_before
