"""End-to-end tests for the producer and analyzer: settings, output flags, restarts and the CLI."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodline.catalog import jobs
from moodline.cli import main
from moodline.files import SharedPath
from moodline.plans.cells import to_cells
from moodline.settings import AnalyzerSettings, ProducerSettings, SettingsError
from moodline.sources import topics
from moodline.sources.tables import BATCH_BYTES_SETTING
from moodline.sources.word_lists import WordListError
from moodline.storage.sentiment import ResultLog, SentimentTable
from moodline.streaming.analyzer import Analyzer
from moodline.streaming.producer import Producer
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    add_rows,
    timestamp_at,
    create_df,
    lexicon,
    make_message,
    status,
    tweet,
)

MALFORMED_JSON = "{cut off on purpose"


@pytest.fixture
def analyzing(tmp_path):
    """Return analyzer settings that start from "earliest", with all directories under tmp_path."""
    folders = {
        name: f"{tmp_path}/{name}"
        for name in ("checkpoint", "table", "log", "quarantine")
    }
    return AnalyzerSettings.load(
        source=add_rows(tmp_path, "topic_messages", []),
        word_lists=add_rows(tmp_path, "lexicon", lexicon()),
        start_position="earliest",
        **folders,
    )


@pytest.fixture
def producing(tmp_path):
    (tmp_path / "feed").mkdir()
    folders = {"checkpoint": f"{tmp_path}/producer", "target": f"{tmp_path}/published"}
    return ProducerSettings.load(source=f"{tmp_path}/feed", **folders)


def write_feed_file(folder, name, *lines):
    """Write a file to the feed directory atomically, as a collector does."""
    staging_path = folder / name
    staging_path.write_text("\n".join(lines), encoding="utf-8")
    staging_path.rename(folder / "feed" / name)


def texts(table):
    return table.read().select("tweet_id", "tweet_text")


def test_omitted_flags_default_to_false(tmp_path):
    config_path = tmp_path / "analyzer.toml"
    config_path.write_text('source = "in"\ncheckpoint = "progress"')
    settings = AnalyzerSettings.load(str(config_path))
    names = ("print_results", "persist", "write_log", "write_quarantine", "forward")
    flags = [getattr(settings, name) for name in names]
    assert not any(flags)
    assert (settings.batch_interval, settings.start_position) == (2, "latest")


@pytest.mark.parametrize(
    "wrong, complaint",
    [
        ({"presist": True}, "unknown settings .* presist"),
        ({"persist": "false"}, "persist must be one of"),
        ({"persist": True, "table": None}, "table is not set"),
        ({"start_position": "smallest"}, "start_position must be one of"),
        ({"batch_interval": "2"}, "number of seconds"),
    ],
)
def test_invalid_settings_are_rejected(wrong, complaint):
    with pytest.raises(SettingsError, match=complaint):
        AnalyzerSettings.load(**wrong)


def test_analyzer_raises_on_missing_word_list(spark, analyzing, tmp_path):
    without_negative = [row for row in lexicon() if row["polarity"] != "neg"]
    path = add_rows(tmp_path / "other", "lexicon", without_negative)
    with pytest.raises(WordListError, match="neg"):
        Analyzer(spark, replace(analyzing, word_lists=path))


def test_analyzer_prints_ten_results_without_persisting_by_default(
    spark, analyzing, tmp_path, capsys
):
    add_rows(
        tmp_path,
        "topic_messages",
        [make_message(n, status(n, "Awful!")) for n in range(15)],
    )

    Analyzer(spark, analyzing).run(drain=True)

    assert capsys.readouterr().out.count("Awful!") == 10
    assert not any(
        (tmp_path / name).exists() for name in ("table", "log", "quarantine")
    )


def test_upsert_keeps_latest_arrival_regardless_of_read_order(
    spark, analyzing, tmp_path
):
    settings = replace(analyzing, persist=True, print_results=False)
    invalid = [
        make_message(8, status(1, None)),
        make_message(9, status(1, "autre", lang="fr")),
    ]
    other_topic_message = make_message(7, status(2, "other topic"), topic="tweets.test")
    for messages in (
        [make_message(5, status(1, "last")), *invalid],
        [make_message(3, status(1, "first"))],
    ):
        add_rows(tmp_path, "topic_messages", [*messages, other_topic_message])
        analyzer = Analyzer(spark, settings)
        analyzer.run(drain=True)

    assert_same_rows(texts(analyzer.table), [(1, "last")])


def test_latest_start_position_skips_backlog_only_on_first_run(
    spark, analyzing, tmp_path
):
    settings = replace(
        analyzing, start_position="latest", persist=True, print_results=False
    )
    for n, text in enumerate(["backlog", "while stopped"]):
        add_rows(tmp_path, "topic_messages", [make_message(n, status(n, text))])
        analyzer = Analyzer(spark, settings)
        analyzer.run(drain=True)

    assert_same_rows(texts(analyzer.table), [(1, "while stopped")])


def test_batch_retry_after_sink_failure_writes_no_duplicates(
    spark, analyzing, tmp_path
):
    settings = replace(analyzing, persist=True, write_log=True, write_quarantine=True)
    values = [status(1, "good"), status(1, "bad"), MALFORMED_JSON, None]
    add_rows(
        tmp_path,
        "topic_messages",
        [make_message(n, value) for n, value in enumerate(values)],
    )
    (tmp_path / "a file").touch()

    with pytest.raises(StreamingQueryException):
        Analyzer(spark, replace(settings, quarantine=f"{tmp_path}/a file/below")).run(
            drain=True
        )
    analyzer = Analyzer(spark, settings)
    assert analyzer.log.read().count() == 2
    analyzer.run(drain=True)

    assert_same_rows(texts(analyzer.table), [(1, "bad")])
    assert_same_rows(texts(analyzer.log), [(1, "good"), (1, "bad")])
    assert_same_rows(
        analyzer.quarantine.read().select("msg_value"), [(MALFORMED_JSON,), (None,)]
    )


def test_forwards_latest_result_per_tweet_to_external_sink(spark, analyzing, tmp_path):
    values = (
        status(1, "good"),
        status(1, "bad"),
        MALFORMED_JSON,
        status(2, "the great"),
    )
    add_rows(
        tmp_path, "topic_messages", [make_message(*pair) for pair in enumerate(values)]
    )
    sink = {"forward_format": "orc", "forward_options": {"path": f"{tmp_path}/store"}}

    Analyzer(spark, replace(analyzing, forward=True, **sink)).run(drain=True)

    expected = [
        (1, "bad", "bad", 0, 1, "negative"),
        (2, "the great", " great", 0.5, 0, "positive"),
    ]
    assert_same_rows(spark.read.orc(f"{tmp_path}/store"), expected)
    assert not (tmp_path / "table").exists()


@pytest.mark.parametrize("persist", [False, True])
def test_stale_results_are_not_forwarded(spark, analyzing, tmp_path, persist):
    sink = {"forward_format": "orc", "forward_options": {"path": f"{tmp_path}/store"}}
    late = [make_message(3, status(1, "older")), make_message(4, status(2, "other"))]
    for messages in (
        [make_message(5, status(1, "newer"))],
        late,
        [make_message(6, status(1, "newest"))],
    ):
        add_rows(tmp_path, "topic_messages", messages)
        Analyzer(spark, replace(analyzing, forward=True, persist=persist, **sink)).run(
            drain=True
        )

    forwarded = spark.read.orc(f"{tmp_path}/store").select("tweet_id", "tweet_text")
    assert_same_rows(forwarded, [(1, "newer"), (2, "other"), (1, "newest")])


def test_backlog_is_processed_in_bounded_batches(spark, analyzing, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for n in range(3):
        add_rows(
            tmp_path, "topic_messages", [make_message(n, status(n % 2, f"text {n}"))]
        )
    analyzer = Analyzer(session, replace(analyzing, persist=True, print_results=False))

    analyzer.run(drain=True)

    assert len(analyzer.table.segments()) == len(
        spark.read.parquet(analyzing.source).inputFiles()
    )
    assert_same_rows(texts(analyzer.table), [(0, "text 2"), (1, "text 1")])


def test_producer_prints_without_publishing_by_default(
    spark, producing, tmp_path, capsys
):
    user_status = status(1, "Coffee!", user={"screen_name": "ann"})
    write_feed_file(
        tmp_path,
        "a",
        user_status,
        status(2, "train at night", lang="fr"),
        status(3, "coffees"),
        "",
    )

    Producer(spark, producing).run(drain=True)

    assert capsys.readouterr().out.splitlines() == [
        "ann: Coffee!",
        "null: train at night",
    ]
    assert not (tmp_path / "published").exists()


def test_producer_prints_all_rows_of_large_batch_in_order(
    spark, producing, tmp_path, capsys
):
    write_feed_file(tmp_path, "a", *(status(n, f"coffee {n}") for n in range(12_000)))

    Producer(spark, producing).run(drain=True)

    assert capsys.readouterr().out.splitlines() == [
        f"null: coffee {n}" for n in range(12_000)
    ]


@pytest.mark.parametrize("split_bytes", [700, 2_000])
def test_line_numbers_are_preserved_across_file_splits(
    spark, producing, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = [
        status(n, "coffee" + " é" * (n % 9)) if n % 5 else "" for n in range(1, 201)
    ]
    write_feed_file(tmp_path, "a", *(f"{line}\r" for line in lines))
    write_feed_file(tmp_path, "b", *lines[:3])

    Producer(session, replace(producing, publish=True, print_statuses=False)).run(
        drain=True
    )

    published = spark.read.parquet(producing.target)
    expected = [
        pair for file in (lines, lines[:3]) for pair in enumerate(file, 1) if pair[1]
    ]
    assert_same_rows(published.select("msg_offset", "msg_value"), expected)
    assert len(published.inputFiles()) > 4


def test_producer_publishes_exactly_once_after_mid_batch_crash(
    spark, producing, tmp_path, monkeypatch
):
    for n in range(3):
        write_feed_file(tmp_path, str(n), status(n, "coffee"))
    settings = replace(producing, publish=True, print_statuses=False)
    move = SharedPath.move_to

    def move_and_crash(source, target):
        move(source, target)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "move_to", move_and_crash)
        Producer(spark, settings).run(drain=True)
    assert spark.read.parquet(settings.target).count() == 1
    Producer(spark, settings).run(drain=True)

    published = spark.read.parquet(settings.target).select("msg_value")
    assert_same_rows(published, [(status(n, "coffee"),) for n in range(3)])


def test_producer_stops_on_source_error(spark, producing, tmp_path):
    write_feed_file(tmp_path, "a", "made up: this is no Parquet file")
    settings = replace(producing, source_format="parquet", publish=True)

    with pytest.raises(StreamingQueryException):
        Producer(spark, settings).run(drain=True)

    assert not spark.streams.active


def test_producer_and_analyzer_run_concurrently_and_resume_independently(
    spark, producing, analyzing, tmp_path
):
    producer = Producer(spark, replace(producing, publish=True, print_statuses=False))
    flags = {"persist": True, "write_log": True, "print_results": False}
    analyzer = Analyzer(spark, replace(analyzing, source=producing.target, **flags))
    delete_event = json.dumps({"delete": {"status": {"id": 1}}})
    write_feed_file(
        tmp_path,
        "a",
        status(1, "good coffee"),
        delete_event,
        MALFORMED_JSON,
        status(2, "tea"),
    )
    producer.run(drain=True)

    queries = [*producer.launch(), analyzer.launch()]
    try:
        write_feed_file(
            tmp_path, "b", status(1, "bad coffee"), status(3, "café coffee", lang="fr")
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    write_feed_file(tmp_path, "c", status(4, "#weather"))
    producer.run(drain=True)
    analyzer.run(drain=True)

    assert spark.read.parquet(producing.target).filter("msg_key IS NULL").count() == 4
    assert_same_rows(texts(analyzer.table), [(1, "bad coffee"), (4, "#weather")])
    assert analyzer.log.read().count() == 3


def test_kafka_options():
    names = topics.parse_topic_names("a,b,a, b")
    assert topics.kafka_read_options("kafka://one:1,two:2", names, "latest") == {
        "kafka.bootstrap.servers": "one:1,two:2",
        "subscribe": "a,b, b",
        "startingOffsets": "latest",
    }
    assert topics.kafka_write_options("kafka://one:1")["kafka.acks"] == "1"


def test_kafka_records_round_trip_through_messages(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp"""
    messages = topics.from_kafka(
        create_df(spark, schema, [(None, "é".encode(), "a", 1, 2, START)])
    )

    assert messages.dtypes == create_df(spark, "topic_messages", []).dtypes
    assert_same_rows(messages, [("a", 1, 2, START, None, "é")])
    assert_same_rows(topics.to_kafka(messages), [("a", None, "é")])


def test_cli_runs_pipeline_from_feed_to_export(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)
    table = f"{tmp_path}/table"
    topic = f"{tmp_path}/topic"
    settings = tmp_path / "settings.toml"

    def run_command(command, **config):
        config["checkpoint"] = f"{tmp_path}/{command}"
        settings.write_text(
            "\n".join(f"{name} = {json.dumps(v)}" for name, v in config.items())
        )
        main([command, str(settings), "--drain"])

    (tmp_path / "feed").mkdir()
    write_feed_file(tmp_path, "a", status(1, "Awful coffee"))
    archive = add_rows(
        tmp_path, "tweets", [tweet(1, "old", timestamp_at(9)), tweet(2, "Amazing")]
    )
    main(["backfill", archive, table])
    feed_config = {"source": f"{tmp_path}/feed", "keywords": "coffee"}
    run_command("produce", **feed_config, publish=True, target=topic, topic="t")
    run_command(
        "analyze", source=topic, start_position="earliest", persist=True, table=table
    )
    main(["compact", table])
    main(["export", table, f"{tmp_path}/cells"])
    main(["show", table, "1", "3"])

    labels = SentimentTable(spark, table).results().select("tweet_id", "sentiment")
    assert_same_rows(labels, [(1, "negative"), (2, "positive")])
    assert spark.read.parquet(f"{tmp_path}/cells").count() == 10
    assert "Awful coffee" in capsys.readouterr().out


def test_cli_runs_and_lists_jobs(spark, sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)

    main(["run", "lexicon_load", sample_dir, "--output", f"{tmp_path}/out"])
    main(["list"])

    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df, jobs()["lexicon_load"](spark, sample_dir))
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    with pytest.raises(SystemExit) as exc_info:
        main(["show", f"{tmp_path}/nothing"])
    assert exc_info.value.code == 1 and "no sentiment table" in capsys.readouterr().err


def test_cli_resumes_live_table(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)
    command = ["live", "consumed_offsets", str(tmp_path), f"{tmp_path}/offsets"]

    for offset in (3, 7):
        add_rows(
            tmp_path,
            "topic_messages",
            [make_message(offset, None, topic=topic) for topic in "ab"],
        )
        main([*command, "--topics", "b", "--drain"])
    main([*command, "--show"])
    main(["list", "--live"])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|b|0|2|0|3|7|3|" in stdout and "|a|" not in stdout
    assert "trending_hashtags" in stdout
    with pytest.raises(SystemExit):
        main(["live", "author_sessions", *command[2:], "--topics", "b"])


def test_cli_rescores_and_lists_unused_files(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)
    table = f"{tmp_path}/table"
    main(["backfill", add_rows(tmp_path, "tweets", [tweet(1, "meh")]), table])
    new_entry = {"word": "meh", "polarity": "neg", "line_no": 0}

    main(["rescore", table, add_rows(tmp_path, "lexicon", [*lexicon(), new_entry])])
    assert_same_rows(
        SentimentTable(spark, table).results().select("sentiment"), [("negative",)]
    )

    capsys.readouterr()
    main(["unused", table])
    main(["unused", table, "--retention", "0"])
    assert capsys.readouterr().out.split() == [f"{table}/commits/{1:012d}.json"]


def test_cli_passes_job_parameters_and_reports_errors(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)
    command = [
        "run",
        "sampled_sentiment_share",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    for extra_args, error in (
        ([], "does not exist"),
        (["--set", "part=1"], "are: fraction"),
    ):
        with pytest.raises(SystemExit):
            main([*command, *extra_args])
        assert error in capsys.readouterr().err
    add_rows(tmp_path, "lexicon", lexicon())
    add_rows(tmp_path, "tweets", [tweet(n) for n in range(20)])

    main([*command, "--set", "fraction=1.0"])

    assert spark.read.parquet(f"{tmp_path}/out").first().sampled == 20


def test_cli_compacts_log_and_decodes_cells(spark, analyzing, tmp_path, monkeypatch):
    monkeypatch.setattr("moodline.cli.build_session", lambda *args: spark)
    add_rows(
        tmp_path,
        "topic_messages",
        [make_message(n, status(1, f"text {n}")) for n in range(3)],
    )
    names = ("source", "checkpoint", "log", "start_position")
    overrides = [f"--set={name}={getattr(analyzing, name)}" for name in names]
    main(["analyze", "--drain", "--set", "write_log=true", *overrides])

    main(["compact-log", analyzing.log, "2024-03-05T00:00:02"])
    log = ResultLog(spark, analyzing.log)
    assert_same_rows(texts(log), [(1, "text 1"), (1, "text 2")])

    versioned = log.read().withColumn("version", F.struct(*topics.ARRIVAL_ORDER))
    to_cells(versioned, keep=["version"]).write.parquet(f"{tmp_path}/dump")
    main(["decode", f"{tmp_path}/dump", f"{tmp_path}/rows"])
    decoded = spark.read.parquet(f"{tmp_path}/rows").select("tweet_text", "versions")
    assert_same_rows(decoded, [("text 2", 2)])
