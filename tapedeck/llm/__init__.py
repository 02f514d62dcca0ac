"""Operators that prepare text for training language models. Nothing else in the library depends on them.

=====================  ====================================================================
``chat``               Normalization of chat formats to canonical turns
``chat_template``      Conversion between turns and training text with a loss mask
``sharding``           Balanced shards on a consistent-hash ring
``toxicity``           A sentence-level classifier trained on document labels
``suffix_dedup``       Deduplication of byte substrings against earlier documents
``substring_dedup``    Deduplication of word n-grams against earlier documents
``jaccard_join``       Exact Jaccard similarity join and near-duplicate clustering
``fingerprints``       Chunk fingerprints for measuring containment between texts
``neighbours``         Nearest-neighbour search by inner product
``byte_bpe``           Byte-level BPE encoding and decoding
``packing``            Sequence packing without padding
=====================  ====================================================================
"""
