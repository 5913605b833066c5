"""Schemas of the stored tables, and the field order of the raw input files."""

RATING_FIELDS = ("user_id", "isbn", "rating")
READER_FIELDS = ("user_id", "place", "age")
BOOK_FIELDS = (
    "isbn",
    "title",
    "author",
    "pub_year",
    "publisher",
    "image_url_s",
    "image_url_m",
    "image_url_l",
)

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "ratings": "seq bigint, user_id bigint, isbn string, rating int",
    "books": (
        "isbn string, title string, author string, pub_year int, publisher string, "
        "image_url_s string, image_url_m string, image_url_l string"
    ),
    "readers": "user_id bigint, place string, age int",
    "rating_lines": LINE_SCHEMA,
    "book_lines": LINE_SCHEMA,
    "reader_lines": LINE_SCHEMA,
    "user_factors": "user_id bigint, bias float, factors array<float>",
    "book_factors": "isbn string, bias float, factors array<float>",
    "model_info": "model_name string, n_factors int, global_bias float",
    "rec_requests": "request_id bigint, user_id bigint, top_n int",
}
