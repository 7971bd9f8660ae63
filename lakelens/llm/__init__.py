"""Jobs that turn a raw document corpus into training data.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to a folder of parquet tables. Nothing else in the library imports this
subpackage.

    shards          size-balanced shards from a k-d tree over metadata
    decontaminate   documents that hold benchmark items
    pieces          SentencePiece encoding and decoding
    url_rules       allow and block rules on hosts and paths
    token_counts    token counts from a compiled byte-pair transducer
    main_text       the article text of a web page
    simhash         near-duplicate groups by SimHash
    neighbours      approximate nearest neighbours
    secrets         credentials in texts
    quality         document quality with per-site evidence
    token_files     token ids as equal-length sequences in Arrow files
    repeats         stretches of text that repeat with a period
    clusters        k-means with exact whole numbers
    graph           connected components, shared by the above
"""
