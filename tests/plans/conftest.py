"""Fixtures for eight synthetic passengers whose cleaned records can be computed by hand."""

import pytest

from rowsmith.operators.reshape import split_labelled_unlabelled
from rowsmith.plans.passengers import LABEL, read_passengers
from rowsmith.plans.preparation import prepare_features

PASSENGERS_CSV = """\
PassengerId,HomePlanet,CryoSleep,Cabin,Destination,Age,VIP,\
RoomService,FoodCourt,ShoppingMall,Spa,VRDeck,Name,Transported
0001_01,Tarvenn,False,B/1/P,NUMBRA-4f,0,False,0,0,0,0,0,A,True
0001_02,Quorath,True,B/2/S,,5,False,,0,0,,0,B,True
0001_03,,False,,NUMBRA-4f,12,,10,20,0,40,0,,False
0002_01,,,F/5/S,,,False,,0,0,,0,D,False
0003_01,Ilmorae,False,F/8/S,31 Oshtari c,55,True,30,0,5,100,0,E,False
0003_02,Ilmorae,False,,31 Oshtari c,56,False,50,0,0,7,3,F,True
0004_01,,True,T/9/P,KRX J204.7-18,18,False,,,,,,G,
0005_01,Tarvenn,,,,,,,0,0,0,0,H,
"""


@pytest.fixture(scope="package")
def raw(spark, tmp_path_factory):
    """Return the six labelled and two unlabelled passengers as separate DataFrames."""
    path = tmp_path_factory.mktemp("raw") / "passengers.csv"
    path.write_text(PASSENGERS_CSV)
    return split_labelled_unlabelled(read_passengers(spark, str(path)), LABEL)


@pytest.fixture(scope="package")
def prepared_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("prepared"))


@pytest.fixture(scope="package")
def prepared(raw, prepared_dir):
    return prepare_features(*raw, prepared_dir)
