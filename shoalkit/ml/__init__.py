"""``pyspark.ml`` stages that wrap the operators, with support for ``Pipeline``, tuning and persistence.

Stages read the plain numeric columns listed in ``inputCols``, so no ``VectorAssembler`` is needed. Stages that
sample or break ties also require a unique ``idCol``. Clustering stages add a ``cluster_no`` column.
"""

from shoalkit.ml.clustering import (
    Dbscan,
    FuzzyCMeans,
    GaussianMixture,
    Hdbscan,
    KMeans,
    SelfOrganisingMap,
    Spectral,
    ValidityEvaluator,
    Ward,
)
from shoalkit.ml.features import (
    FenceCapper,
    IsolationForest,
    KernelComponents,
    LabelEncoder,
    MedianImputer,
    ModeImputer,
    PrincipalComponents,
    RobustScaler,
    SparseComponents,
    Standardizer,
    TruncatedSvd,
    VarianceFilter,
)
from shoalkit.ml.stages import FittedStage

__all__ = [
    "Dbscan",
    "FenceCapper",
    "FittedStage",
    "FuzzyCMeans",
    "GaussianMixture",
    "Hdbscan",
    "IsolationForest",
    "KMeans",
    "KernelComponents",
    "LabelEncoder",
    "MedianImputer",
    "ModeImputer",
    "PrincipalComponents",
    "RobustScaler",
    "SelfOrganisingMap",
    "SparseComponents",
    "Spectral",
    "Standardizer",
    "TruncatedSvd",
    "ValidityEvaluator",
    "VarianceFilter",
    "Ward",
]
