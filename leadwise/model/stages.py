"""Base class for custom `pyspark.ml` stages that are persisted with their pipeline."""

import json
import time

import pyspark
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter

from leadwise.sources.files import Location


def make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _ParamWriter(MLWriter):
    """Writes the same metadata as MLlib's writer, without starting Python workers for one line."""

    def __init__(self, stage: "Stage"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        param_map = self.stage.extractParamMap()
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": pyspark.__version__,
            "uid": self.stage.uid,
            "paramMap": {param.name: value for param, value in param_map.items()},
            "defaultParamMap": {},
        }
        Location(self.sparkSession, f"{path}/metadata/part-00000").write_text(
            json.dumps(metadata)
        )


class Stage(DefaultParamsReadable, MLWritable):
    """Mixin for estimators and models whose entire state is in JSON-serializable params."""

    def __init__(self, **kwargs: object):
        super().__init__()
        self._set(**kwargs)

    def __getitem__(self, name: str) -> object:
        return self.getOrDefault(name)

    def write(self) -> MLWriter:
        return _ParamWriter(self)
