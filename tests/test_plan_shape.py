"""Plan shape: pushed filters, pruned columns, partial aggregation, no Python."""

from tagpulse.plans import filters, topic_sentiment


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_sentiment_plan(spark, sf001):
    text = plan(topic_sentiment.topic_sentiment_normalized(spark, sf001))
    assert "ReadSchema: struct<text:string>" in text or "struct<text:string>" in text
    assert "Python" not in text and "BatchEvalPython" not in text
    assert "partial_sum" in text


def scan_node(df):
    node = df._jdf.queryExecution().executedPlan()
    found = []

    def walk(n):
        if "FileSourceScanExec" in n.getClass().getName():
            pushed = n.metadata().get("PushedFilters")
            found.append(pushed.get() if pushed.isDefined() else "")
        children = n.children()
        for i in range(children.size()):
            walk(children.apply(i))
        if n.nodeName() == "AdaptiveSparkPlan":
            walk(n.inputPlan() if hasattr(n, "inputPlan") else n.executedPlan())

    walk(node)
    return " ".join(found)


def test_language_filter_pushed_to_scan(spark, sf001):
    text = scan_node(filters.language_filter(spark, sf001))
    assert "EqualTo(lang,en)" in text or "In(lang" in text


def test_box_filter_pushed_to_scan(spark, sf001):
    text = scan_node(filters.bounding_box_filter(spark, sf001))
    assert "GreaterThanOrEqual(lon" in text and "LessThanOrEqual(lat" in text
