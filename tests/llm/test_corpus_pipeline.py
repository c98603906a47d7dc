import pandas as pd
import pytest

import corpus_pipeline
from gridpulse.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import generate_text

FOOTER = "theing andter whaous"


def run_by_stage(spark, docs, folder) -> dict[str, pd.DataFrame]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs, results[name] = spark.read.parquet(f"{folder}/{name}"), pd.read_parquet(
            f"{folder}/{name}"
        )
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, documents, cluttered, tmp_path
):
    clean_docs = {
        n: (generate_text(n, 80, lang).replace("\n", " "), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 30)
    }
    long_text = generate_text(500, 6000).replace("\n", " ")
    dirty_docs = {
        100: (None, None),
        101: ("12 34 !", "aa"),
        102: ("совершенно другой язык без общих букв", None),
        **{
            n: (f"{generate_text(n).replace(chr(10), ' ')}\n{FOOTER}", "aa")
            for n in range(200, 212)
        },
        212: (FOOTER, "aa"),
        300: (long_text, "aa"),
        301: (f"{long_text} ble", "aa"),
        302: (long_text.upper(), "aa"),
        # Fake credential for testing.
        400: (
            f"{generate_text(400).replace(chr(10), ' ')} password=m4de-up-v4lue",
            "aa",
        ),
    }
    input_rows = [
        (n, text, lang, f"site{n % 20}", len(text or ""))
        for n, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    results = run_by_stage(
        spark, cluttered(documents([*input_rows, input_rows[0]])), tmp_path
    )

    *filtered, packed = results.values()
    assert all(tuple(docs.columns) == corpus_pipeline.COLUMNS for docs in filtered)
    assert all(list(docs.n_chars) == list(docs.text.str.len()) for docs in filtered)
    dropped_ids = [
        sorted({row[0] for row in input_rows} - set(docs.doc_id))
        for docs in results.values()
    ]
    assert (
        dropped_ids
        == [[100, 101, 102], [100, 101, 102, 212]]
        + [[100, 101, 102, 212, 301, 302]] * 3
    )
    texts = filtered[-1].set_index("doc_id", verify_integrity=True).text
    assert all(texts[n] == text for n, (text, _) in clean_docs.items())
    assert [n for n in range(200, 212) if texts[n].endswith(FOOTER)] == [200]
    assert texts[400].endswith(" password=[REDACTED]")
    assert list(packed.ids.str.len()) == list(4 * packed.length)
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_run_matches_staged_execution_and_removes_secrets_and_near_duplicates(
    spark, sample_dir, tmp_path
):
    results = run_by_stage(spark, read_table(spark, sample_dir, "documents"), tmp_path)
    assert collect_sorted_rows(corpus_pipeline.run(spark, sample_dir)) == sorted(
        results["best_fit_packing"].itertuples(index=False)
    )
    before = results["line_dedup"]
    after = results["simhash_near_dedup"]
    components = brute_force.simhash_components(
        list(zip(before.doc_id, map(brute_force.simhash, before.text)))
    )
    assert sorted(after.doc_id) == sorted(
        {component_id for _, _, component_id in components}
    )
    assert 0.8 < len(after) / len(before) < 1
    assert any(map(brute_force.base_secrets, after.text))
    assert not any(map(brute_force.base_secrets, results["secret_scan"].text))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, name, stage):
    output_ids = collect_sorted_rows(stage(spark, odd_docs.coalesce(2), ""), "doc_id")
    assert (100 - len(made_up.EDGE_CASE_TEXTS),) in output_ids and set(output_ids) <= {
        row[:1] for row in made_up.make_edge_case_documents()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main([made_up.write_corpus(tmp_path), f"{tmp_path}/out"], spark)
    output = pd.read_parquet(tmp_path / "out")
    assert output.empty and list(output) == [
        "sequence_id",
        "ids",
        "length",
        "doc_ids",
        "offsets",
    ]


def test_fails_fast_when_output_path_exists(spark, tmp_path):
    folder = made_up.write_corpus(tmp_path, documents=[(1, "Two words")])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([folder, f"{folder}/documents.parquet"], spark)
    assert brute_force.read_rows(folder, "documents", "text") == [("Two words",)]
