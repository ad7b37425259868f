"""Form-post cleaning and validation, and quality checks finding planted faults."""

from decimal import Decimal as D

from golden import at, frames, golden_rows, post
from marketlens.operators import accounts, quality
from marketlens.operators import requests as rq
from marketlens.sources import schemas


def test_normalize_parsing(spark):
    # made-up form input with stray blanks and malformed numbers
    posts = [
        post(1, 0, "listing_save", title="\t Lamp \n", category_id=" 12 ", stock_quantity="5abc",
             price="1,200.00", roles=[" Admin ", "", "admin", " buyer"]),
        post(2, 0, "listing_save", category_id="-3", stock_quantity=" 7 ", price="12.5"),
        post(3, 0, "register", email="  MiXeD@Example.TEST ", language_pref=None),
        post(3, 0, "register", email="  MiXeD@Example.TEST ", language_pref=None),
        post(4, 0, "listing_save", price="12.345", stock_quantity="", category_id="1.0"),
    ]
    df = spark.createDataFrame(posts, schemas.FORM_POSTS.schema)
    got = {r.request_id: r for r in rq.normalize(df).collect()}
    assert len(got) == 4
    assert got[1].title == "Lamp" and got[1].category_n == 12 and got[1].stock_n is None
    assert got[1].price_n is None and got[1].role_list == ["Admin", "admin", "buyer"]
    assert got[2].category_n == -3 and got[2].stock_n == 7 and got[2].price_n == D("12.50")
    assert got[3].email == "mixed@example.test" and got[3].language_pref == "English"
    assert got[3].role_list is None
    assert got[4].price_n is None and got[4].stock_n is None and got[4].category_n is None


def test_registration_errors_in_order(spark):
    # made-up registrations: the passwords are invented for the test
    posts = [
        post(1, 0, "register", full_name="A", email="new@example.test", phone="1", township="T",
             password="Abcdefg1"),
        post(2, 0, "register", full_name="", email="bad..dot@example.test", phone="1", township="T",
             password="short1A"),
        post(3, 0, "register", full_name="C", email="AYO@example.test", phone="1", township="T",
             password="ÀÀÀÀ1a"),
        post(4, 0, "register", full_name="D", email="x@localhost", phone="1", township="T",
             password="abcdefgh1"),
    ]
    t = frames(spark, form_posts=posts)
    got = {r.request_id: r for r in rq.validate_registrations(t.form_posts, t.users).collect()}
    assert got[1].valid and got[1].errors == []
    assert got[2].errors == [rq.COMPLETE_ALL, rq.BAD_EMAIL, rq.WEAK_PASSWORD]
    # 'ÀÀÀÀ1a' is 10 bytes but has no ASCII upper-case letter
    assert got[3].errors == [rq.WEAK_PASSWORD, rq.EMAIL_TAKEN]
    assert got[4].errors == [rq.BAD_EMAIL, rq.WEAK_PASSWORD]


def test_register_rejects_second_same_email(spark):
    posts = [
        post(1, 0, "register", full_name="A", email="dup@example.test", phone="1", township="T",
             password="Abcdefg1", password_hash="hA"),
        post(2, 1, "register", full_name="B", email="DUP@example.test", phone="1", township="T",
             password="Abcdefg1", password_hash="hB"),
    ]
    out = accounts.register_users(frames(spark, form_posts=posts))
    res = {r.request_id: r for r in out["result"].collect()}
    assert res[1].outcome == "created" and res[1].user_id == 7
    assert res[2].outcome == "rejected" and res[2].errors == [rq.EMAIL_TAKEN]
    roles = {(r.user_id, r.role_id, r.assigned_by_user_id) for r in out["user_roles"].collect()}
    assert {(7, 1, 7), (7, 2, 7)} <= roles
    assert [r.display_name for r in out["seller_profiles"].collect()] == ["A"]


def test_user_edit_guards(spark):
    posts = [
        # admin (5) may not grant super_admin: it is dropped, leaving no role
        post(1, 0, "user_save", actor_id=5, full_name="N", email="n@example.test", phone="1",
             township="T", password="Abcdefg1", roles=["super_admin"]),
        # super admin editing themself without super_admin
        post(2, 0, "user_save", actor_id=4, user_id=4, full_name="Di", email="di@example.test",
             phone="1", township="T", password="", roles=["admin"]),
        # blank password on edit is fine; weak one is a reset error
        post(3, 0, "user_save", actor_id=4, user_id=1, full_name="Ayo", email="AYO@example.test",
             phone="1", township="T", password="weak", roles=["Buyer"]),
    ]
    got = {r.request_id: r for r in rq.validate_user_edits(frames(spark, form_posts=posts)).collect()}
    assert got[1].errors == [rq.NEED_ROLE] and got[1].role_slugs == []
    assert got[2].errors == [rq.KEEP_SUPER]
    assert got[3].errors == [rq.WEAK_RESET] and got[3].role_slugs == ["buyer"]


def test_listing_validation(spark):
    posts = [
        post(1, 0, "listing_save", title="T", category_id="1", price="10", stock_quantity="1",
             image_url="not a url", current_image_url=" https://img.example.test/a.jpg ",
             description="d"),
        post(2, 0, "listing_save", title="T", category_id="0", price="10", stock_quantity="0",
             image_url="", current_image_url=None, description="d"),
        post(3, 0, "listing_save", title="T", category_id="2", price="10", stock_quantity="3",
             image_url="HTTPS://img.example.test/b.jpg", description="d"),
    ]
    got = {r.request_id: r for r in rq.validate_listings(
        spark.createDataFrame(posts, schemas.FORM_POSTS.schema)).collect()}
    assert got[1].errors == [rq.BAD_IMAGE] and got[1].image_final == "https://img.example.test/a.jpg"
    assert got[2].errors == [rq.COMPLETE_LISTING, rq.LOW_STOCK] and got[2].image_final == ""
    assert got[3].valid and got[3].image_final == "HTTPS://img.example.test/b.jpg"


def test_quality_checks_find_planted_faults(spark):
    rows = golden_rows()
    users = list(rows["users"])
    users.append((7, "X" * 121, "Ayo@Example.test ", "1", "T", "English", "h", "unknown", "active",
                  at(9), at(9)))
    users.append((7, "Y", "y@example.test", "1", "T", "English", "h", "verified", "active", at(9), at(9)))
    listings = list(rows["listings"])
    bad = list(listings[0])
    bad[0], bad[2] = 99, 42
    listings.append(tuple(bad))
    t = frames(spark, users=users, listings=listings)
    tables = {n: getattr(t, n) for n in (s.name for s in schemas.MARKETPLACE)}
    cols = {(r.table_name, r.row_key, r.column_name, r.rule)
            for r in quality.check_column_constraints(tables).collect()}
    assert ("users", "7", "full_name", "length") in cols
    assert ("users", "7", "verification_status", "domain") in cols
    fks = {(r.child_table, r.child_column, r.row_key, r.missing_id)
           for r in quality.check_foreign_keys(tables).collect()}
    assert fks == {("listings", "category_id", "99", 42)}
    uniq = {(r.table_name, r.key_name, r.key_value, r.occurrences)
            for r in quality.check_unique_keys(tables).collect()}
    assert ("users", "id", "7", 2) in uniq
    assert ("users", "email", "ayo@example.test", 2) in uniq
    summary = {(r.check, r.table_name, r.rule): r.violations for r in quality.audit_summary(
        quality.check_column_constraints(tables), quality.check_foreign_keys(tables),
        quality.check_unique_keys(tables)).collect()}
    assert summary[("foreign_key", "listings", "category_id")] == 1
    assert summary[("column", "users", "full_name:length")] == 1


def test_quality_clean_fixture_has_no_findings(spark):
    t = frames(spark)
    tables = {n: getattr(t, n) for n in (s.name for s in schemas.MARKETPLACE)}
    assert quality.check_column_constraints(tables).count() == 0
    assert quality.check_foreign_keys(tables).count() == 0
    assert quality.check_unique_keys(tables).count() == 0
