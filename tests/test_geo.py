"""Distance searches across the 180th meridian, where the grid's last and first columns meet."""

from velolake.operators.geo import nearest_points, points_within


def test_neighbours_across_the_meridian(spark):
    points = spark.createDataFrame([("p", 10.0, 179.9995)], "pid string, lat double, lng double")
    targets = spark.createDataFrame([("west", 10.0, 179.99), ("east", 10.0, -179.9995)], "tid string, tlat double, tlng double")
    near = nearest_points(points, targets).first()
    assert near.tid == "east" and 100 < near.distance_m < 120
    assert points_within(points, targets, 250.0).count() == 1
