"""Text exports landed as input tables give the jobs the same fields as the files hold."""

import os

from ledgerloom.plans.books import books_per_year
from ledgerloom.plans.cars import cars_horsepower_over_200
from ledgerloom.plans.exports import land_lines, land_quoted


def test_jobs_run_on_landed_exports(spark, scratch):
    # Made-up exports: separators and quotes inside a title, a year that is none, a header line.
    base = scratch.replace("file:", "")
    os.makedirs(base)
    with open(f"{base}/books.csv", "w") as out:
        out.write('"isbn";"title";"author";"year";"publisher";"s";"m";"l"\n'
                  '"1";"One; or ""two""";"A";"2001";"P";"";"";""\n'
                  '"2";"Two";"B";"2001";"P";"";"";""\n"3";"Three";"C";"soon";"P";"";"";""\n')
    with open(f"{base}/cars.txt", "w") as out:
        out.write("Car;MPG;Cylinders;Displacement;Horsepower;Weight;Acceleration;Model;Origin\n"
                  "x;14.0;8;455.0;225.0;3086;10.0;70;US\ny;24.0;4;113.0;95.0;2372;15.0;70;Japan\n")
    land_quoted(spark, f"{scratch}/books.csv", f"{scratch}/tables", "books")
    land_lines(spark, f"{scratch}/cars.txt", f"{scratch}/tables", "car_lines")
    assert [tuple(r) for r in books_per_year(spark, f"{scratch}/tables").collect()] == [(2001, 2)]
    assert [tuple(r) for r in cars_horsepower_over_200(spark, f"{scratch}/tables").collect()] == [(225.0, 1)]
