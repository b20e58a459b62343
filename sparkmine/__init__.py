"""sparkmine: data-mining operators and jobs written on the Spark DataFrame API.

Stateless operators live in ``sparkmine.operators`` and ``sparkmine.functions``;
table readers and writers in ``sparkmine.sources``; learned models in
``sparkmine.ml``; end-to-end jobs over the healthcare, insurance, loan, image and
text tables in ``sparkmine.plans``; streaming jobs in ``sparkmine.streaming``.
"""

__version__ = "0.1.0"
