"""CSV round trips keep awkward titles intact and bind columns by header name."""

from shelfwise.session import new_work_dir
from shelfwise.sources.csv import read_ratings_csv, read_recs_csv, write_ratings_csv, write_recs_csv

TITLES = ['Say "Hi", Bob', "back\\slash", "two\nlines", "  outer spaces  ", "NA", "", None, "École, déjà",
          '"', "a,b", "\\\"", "trailing\\", "a\r\nb", "c\rd", "tab\there", "\u2028sep", "emoji \U0001F4DA", "  "]


def test_ratings_round_trip(spark):
    rows = [(i + 1, 100 + i, float(i % 10), t) for i, t in enumerate(TITLES)] + [(99, 9, None, "x")]
    df = spark.createDataFrame(rows, "user_id bigint, book_id bigint, rating float, title string")
    path = new_work_dir(spark, "csv-test")
    write_ratings_csv(df, path)
    write_ratings_csv(df, path)  # replaces earlier output
    back = read_ratings_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_recs_bound_by_header_name(spark):
    path = new_work_dir(spark, "csv-test")
    df = spark.createDataFrame([(1, 2, 7.5, "t,1"), (3, 4, 9.0, None)],
                               "user_id bigint, book_id bigint, score double, title string")
    reordered = df.select("title", "score", "book_id", "user_id")
    reordered.write.mode("overwrite").options(header="true", escape='"').csv(path)
    back = read_recs_csv(spark, path)
    assert back.columns == ["user_id", "book_id", "score", "title"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_recs_csv(df, path)
    assert sorted(map(tuple, read_recs_csv(spark, path).collect()), key=str) == sorted(
        map(tuple, df.collect()), key=str)


def test_raw_exports_read_by_name_in_file_order(spark, tmp_path):
    from shelfwise.operators import prepare as P
    from shelfwise.sources.csv import read_books_csv, read_raw_ratings_csv

    folder = str(tmp_path)
    # made-up export files; extra and reordered columns are bound by header name
    with open(f"{folder}/Books.csv", "w") as f:
        f.write('Book-Author,ISBN,Book-Title\nX,0001,"Dune, ""Book 1"""\nY,0002,"two\nlines"\n')
    export_lines = ["ISBN,Book-Rating,User-ID"] + [f"000{1 + i % 2},{5 + i % 3},{i % 4}" for i in range(40)]
    with open(f"{folder}/Ratings.csv", "w") as f:
        f.write("\n".join(export_lines) + "\n")
    books = read_books_csv(spark, f"{folder}/Books.csv")
    assert sorted(map(tuple, books.collect())) == [("0001", 'Dune, "Book 1"'), ("0002", "two\nlines")]
    raw = read_raw_ratings_csv(spark, f"{folder}/Ratings.csv")
    assert [r.seq for r in raw.orderBy("seq").collect()] == list(range(40))
    first = raw.orderBy("seq").first()
    assert (first.user_id, first.isbn, first.rating) == ("0", "0001", "5")
    prepared = P.prepare_ratings(books, raw, min_user=2, min_book=2)
    assert prepared.count() == 40


def test_prepared_table_csv_export(spark, data_root):
    import os

    from shelfwise.plans.preparation import prepare_book_ratings

    folder = os.path.join(data_root, "odd")
    out = new_work_dir(spark, "prepared")
    csv = new_work_dir(spark, "prepared-csv")
    stored = prepare_book_ratings(spark, folder, output=out, csv_output=csv)
    back = read_ratings_csv(spark, csv)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    header = spark.read.text(csv).first()[0]
    assert header == "userId,bookId,rating,title"
