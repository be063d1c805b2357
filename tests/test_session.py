"""The recommended session settings are accepted by Spark."""

from factline.session import RECOMMENDED_CONF


def test_recommended_settings_apply(spark):
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore") or key == "spark.sql.session.timeZone":
            continue
        old = spark.conf.get(key, None)
        spark.conf.set(key, value)
        assert spark.conf.get(key) == value
        if old is not None:
            spark.conf.set(key, old)
