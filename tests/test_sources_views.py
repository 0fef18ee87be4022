"""Line sources and the SQL view over a result."""

from tagpulse.operators.aggregates import result_view
from tagpulse.sources.tables import socket_line_stream, text_line_stream


def test_text_line_stream_reads_dropped_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("love #crit\nbad #gg\n")
    stream = text_line_stream(spark, str(tmp_path))
    assert stream.isStreaming and stream.columns == ["line"]
    q = stream.writeStream.format("memory").queryName("dropped_lines").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.line for r in spark.sql("SELECT * FROM dropped_lines").collect()) == ["bad #gg", "love #crit"]


def test_socket_stream_plan_only(spark):
    stream = socket_line_stream(spark, "localhost", 9009)
    assert stream.isStreaming and stream.columns == ["line"]


def test_result_view(spark):
    df = spark.createDataFrame([("chess", 1, 3, 0.33)], "topic string, sentiment_sum long, post_count long, average_sentiment double")
    assert [tuple(r) for r in result_view(df, "results_under_test").collect()] == [("chess", 0.33)]
