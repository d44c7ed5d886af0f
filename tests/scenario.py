"""Three synthetic snapshots with manually computed expected results."""

from pathlib import Path

from tests.support import snapshot, uid

MORNING, EVENING, OLDER = map(
    snapshot, ["20250110_080000", "20250110_200000", "20250105_080000"]
)

_COMMON_HEADER_COLUMNS = "age,gender,size,status,date_arrived,adopted_date,type,breed,shelter_name,city,state"
SNAPSHOT_CSVS = {
    MORNING: """pet_id,name,{tail},snapshot_date
{1},Ace,3,Male,Large, available ,2025-01-01,,dog,Mixed,North,Austin,TX,2025-01-10
{2},Bea,2.0,Female,Small,PENDING,2024-12-20,2025-01-05, CAT , Mixed ,North,Dallas,TX,2025-01-10
{3},Cy,two,Male,Medium,adopted,2024-11-02,,Dog,Collie,South,Reno,NV,2025-01-10
{4},Dot,,Female,Small,Adopted,junk,2025-02-30,guinea-pig,Teddy,South,Reno,NV,2025-01-10
{5},Eli,7,Male,Large,Available,2024-10-10,,Dog,Collie,South,Reno,NV,2025-01-10
""",
    EVENING: """name,pet_id,{tail},snapshot_date,note
Ace,{1},,Male,Large,Available,2025-01-01,2025-01-10,Dog,Mixed,North,Austin,TX,2025-01-10,x
Fig,{6},1,Female,Small,Pending,2025-01-09,,Cat,Manx,East,,NA,2025-01-10,x
Fig,{6},1,Female,Small,Available,2025-01-09,,Cat,Manx,East,,NA,2025-01-10,x
""",
    OLDER: """pet_id,name,{tail},snapshot_date
{5},Eli,7,Male,Large,Pending,2024-10-10,,Dog,Collie,South,Reno,NV,2025-01-05
{7},Gus,9,Male,Medium,Available,2024-12-31,,Cat,Manx,North,Austin,TX,2025-01-05
{8},Hal,4,Male,Small,Adopted,2024-12-01,2025-02-01,Dog,Mixed,North,Austin,TX,2025-01-05
""",
}

# Snapshot file, age and status of each pet after loading MORNING, EVENING and then OLDER.
EXPECTED_FINAL_PETS = {
    1: (EVENING, None, "Adopted"),
    2: (MORNING, 2, "Adopted"),
    3: (MORNING, None, "Adopted"),
    4: (MORNING, None, "Adopted"),
    5: (OLDER, 7, "Pending"),
    6: (EVENING, 1, "Available"),
    7: (OLDER, 9, "Available"),
    8: (OLDER, 4, "Adopted"),
}


def deliver(raw_dir: Path, file_name: str) -> str:
    (raw_dir / file_name).write_text(
        SNAPSHOT_CSVS[file_name].format(
            *map(uid, range(9)), tail=_COMMON_HEADER_COLUMNS
        )
    )
    return str(raw_dir / file_name)


def summarize_pets(pets: dict) -> dict:
    return {
        number: (pet.snapshot_file, pet.age, pet.status) for number, pet in pets.items()
    }
