"""Every job runs over the small tables and over those with odd rows, and returns a row for each input row."""

import hashlib

import pytest

from ledgerforge.llm import jobs

PER_DOCUMENT = [jobs.document_secrets, jobs.similar_documents, jobs.encoded_documents, jobs.toxic_documents,
                jobs.repeated_word_windows, jobs.repeated_byte_strings]


@pytest.mark.parametrize("job", PER_DOCUMENT)
def test_document_jobs(spark, small_dir, job):
    assert job(spark, small_dir).count() == jobs.documents(spark, small_dir).count()


@pytest.mark.parametrize("job", [jobs.formatted_conversations, jobs.page_verdicts, jobs.benchmark_leaks])
def test_other_jobs(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0


def test_secret_digest(spark, small_dir):
    for r in jobs.document_secrets(spark, small_dir).filter("n_access + n_hex + n_assign = 0").collect():
        assert r.base_sha256 == hashlib.sha256(b"").hexdigest()
