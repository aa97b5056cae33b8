"""Jobs that prepare text for language-model training.

Quality scoring and rules, near-duplicate joins over texts and embeddings,
language identification, main-text extraction from web pages, and encoding,
counting, packing and storing of tokens.  Nothing else in the library imports
this subpackage.  Executors import it too: ship the package with the job
(``--py-files``) or install it on every machine.
"""
