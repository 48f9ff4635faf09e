"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames and, beside it, the job of
``(spark, root)`` that applies it to the tables under ``root``:

* ``private_data``  -- personal data: candidate spans, boosted trees, thresholds.
* ``neighbours``    -- approximate nearest vectors: one layered graph per shard.
* ``near_copies``   -- SimHash fingerprints linked through Golay codewords.
* ``byte_pairs``    -- byte-level BPE by tree reduction, and its inverse.
* ``credentials``   -- secrets scored by automata learned from labelled formats.
* ``exact_copies``  -- equal texts by composable fingerprints and comparison.
* ``shards``        -- two-pass external shuffle into even shards.
* ``toxicity``      -- weighted lexicon matched in folded text.
* ``language_model``-- Katz backoff model, counted and evaluated in tables.
* ``mixing``        -- document rates that bring domains to target weights.
* ``repeated_passages`` -- byte strings found earlier, by refining buckets of strings.
* ``collocations``  -- phrases that stand together, counted in quotient filters.
* ``token_alignment`` -- which tokens of two vocabularies cover the same bytes.

Nothing outside this package imports it.
"""
