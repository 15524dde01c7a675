"""Sample landing files in the club and billing export formats. All names and figures are synthetic."""

LANDING_FILES = {
    "Batting": """playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO,IBB,HBP,SH,SF,GIDP
ana,2019,1,AAA,NA,9,2000,1,57,3,2,1,,,,,,,,,,
ana,2020,1,AAA,NA,9,100,1,30,5,1,4,,,,,,,,,,
ana,2020,1,AAA,NA,9,100,1,30,5,1,4,,,,,,,,,,
ana,2020,2,AAA,NA,9,100,1,20,,1,6,,,,,,,,,,
bo,2020,1,BBB,NA,9,many,1,1,0,0,0,,,,,,,,,,
,2020,1,CCC,NA,9,-1,1,1,0,0,0,,,,,,,,,,
""",
    "Salaries": """yearID,teamID,lgID,playerID,salary,note.text
2020,AAA,NA,ana,4000000,"signed, ""late\"""
2020,BBB,NA,bo,0,
2021,AAA,NA, cy ,5000000000,back\\
""",
    "People": "playerID,"
    + ",".join(f"detail{n}" for n in range(23))
    + "\nana"
    + "," * 23
    + "\n",
    "Schools": "schoolID,schoolName,schoolCity,schoolState,schoolCountry\r\ns1,École,,,\r\n",
    "CollegePlaying": "\N{BYTE ORDER MARK}playerID,schoolID,yearID\nana,s1,2015\nana,s1,2015\nana,s1,1799\n",
}

LEDGER_CSV = """date,service,usage_type,amount,App,Env,Owner,CostCenter
2024-03-02,AmazonEC2,BoxUsage:tiny,100.00,shop,prod,ops,0100
2024-03-09,AmazonS3,ColdStorage,20.25,shop,prod,N/A,0100
2024-05-01,AmazonS3,Requests-Put,4.00,shop,dev,ops,\t
2024-05-20,EC2-Other,Disk,35.75,shop,dev,ops,0200
"""


def write_landing(landing_dir, **overrides):
    """Write the five landing files, applying any content overrides, and return the directory path."""
    landing_dir.mkdir(exist_ok=True)
    for name, text in {**LANDING_FILES, **overrides}.items():
        (landing_dir / f"{name}.csv").write_bytes(text.encode())
    return str(landing_dir)
